"""Fault injection that fails a job after its data is written but before it is committed."""

import itertools
from contextlib import contextmanager

import pytest

from termloom.runtime import files


@contextmanager
def stop_at_commit(nth):
    """Fail the nth (1-based) commit marker write and assert that the enclosed code raises."""
    original_touch = files.touch
    call_counter = itertools.count(1)

    def failing_touch(spark, path):
        if next(call_counter) == nth:
            raise OSError("simulated stop")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(files, "touch", failing_touch)
        yield
