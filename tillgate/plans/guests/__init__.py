"""Client identity resolution and behavioral analytics."""
