"""Tables maintained incrementally with Structured Streaming.

Each ``maintain_*`` function takes any streaming DataFrame and a :class:`~.runner.Runner`. The
``stream_*`` jobs run them on the shop's source files. None uses a watermark, since late-arriving
rows must never be dropped; row-level state is persisted in tables.
"""
