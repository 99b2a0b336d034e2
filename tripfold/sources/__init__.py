"""Readers and writers: the raw trip feed and the run-stamped warehouse tables."""
