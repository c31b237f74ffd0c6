"""Tables updated incrementally from the log, including corrections for late-arriving records."""
