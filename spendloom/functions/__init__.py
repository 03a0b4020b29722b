"""Column expressions shared by all layers; all of them run inside the JVM."""
