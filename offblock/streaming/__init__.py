"""Structured Streaming jobs that update tables incrementally and resume from checkpoints.

The jobs accept arbitrarily late data, so they set no watermark and keep every report or correction
ID in state. If your feed has bounded lateness, pass it with a watermark on ``received_at``
(``issued_at`` for corrections): older IDs are evicted from state and older rows are dropped.
"""
