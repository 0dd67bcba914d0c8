"""Jobs over invoice export files as they arrive."""

from billrun.streaming.current import fold, keep_current, read_current
from billrun.streaming.eligibility import eligible_stream, start_eligible_stream

__all__ = ["eligible_stream", "fold", "keep_current", "read_current", "start_eligible_stream"]
