"""Input readers and crash-safe output writers."""
