"""Pipeline jobs that read feeds or paths, apply the library's transformations and write the results."""
