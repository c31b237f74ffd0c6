"""Publishers that write quote feed frames to a log."""
