"""Tables that the jobs update incrementally with each load."""
