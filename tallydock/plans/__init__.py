"""Jobs that chain operators and store their results: import, audit, publish, build, merge."""
