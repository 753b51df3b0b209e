"""Row-level logic as column expressions, all evaluated in the JVM."""
