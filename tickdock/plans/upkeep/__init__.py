"""Maintenance jobs that read, merge, audit and clean up the stores written by the listeners."""
