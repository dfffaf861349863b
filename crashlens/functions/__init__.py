"""Column expressions shared by the crash jobs; all run JVM-side in generated code."""
