"""Source system readers and warehouse storage."""
