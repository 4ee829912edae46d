"""Layer jobs and named queries over a folder of exports."""
