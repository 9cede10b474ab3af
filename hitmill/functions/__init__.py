"""Column expressions over log and hit fields. All of them run inside the JVM."""
