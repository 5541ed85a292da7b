"""DataFrame transformations that are independent of directory layout and file format."""
