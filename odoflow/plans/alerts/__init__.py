"""Alert detection, counting and ranking."""
