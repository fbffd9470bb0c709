"""Structured Streaming jobs: answering arriving queries and scoring arriving messages."""

#: Files that a micro-batch takes at most when a backlog is worked off. Each batch has fixed costs, so
#: their number follows the size of the backlog and not the number of files it came in.
BATCH_BYTES = 512 * 1024 * 1024
