"""Employment history derived from the hire, annex and termination reports."""
