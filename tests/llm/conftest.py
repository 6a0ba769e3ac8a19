"""The corpus tests use the session and table folders of the other tests."""
