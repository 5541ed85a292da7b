"""Column expressions for keys, file names, URLs and vectors. All of them run in the JVM."""
