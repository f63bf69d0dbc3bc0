"""Structured Streaming jobs over arrivals, stored scores and uploaded files.

Every job writes through ``foreachBatch`` into a batch log (see ``sinks``): a table
folder with one sub-folder per micro-batch id.  A micro-batch that Spark replays after
a failure finds its folder already complete and writes nothing again, so restarts
from the checkpoint neither lose nor repeat output.
"""
