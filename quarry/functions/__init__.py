"""Column expressions shared by the jobs (JVM-side, code-generated)."""
