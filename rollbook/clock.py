"""The current time, used by every job that is not given an `as_of`."""

from datetime import datetime

_fixed: datetime | None = None


def now() -> datetime:
    """Return the current local time as a naive datetime, or the frozen time if one is set."""
    return _fixed or datetime.now()


def fix(time: datetime | None) -> None:
    """Freeze this process's clock at `time` to replay a past day's jobs; pass None to unfreeze."""
    global _fixed
    _fixed = time
