"""Runtime utilities shared by all jobs: session settings, file system access and scratch space."""
