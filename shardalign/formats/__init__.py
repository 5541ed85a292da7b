"""Byte layouts that tasks decode and encode: ``.npy`` arrays and images."""
