"""Data sources: stored tables, directory trees of season files and micro-batch table replays."""
