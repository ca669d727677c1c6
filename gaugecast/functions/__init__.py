"""Row-level and simple aggregate column expressions that run entirely in the JVM."""
