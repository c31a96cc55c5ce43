"""Chat model clients, the only Python code that runs on executors."""
