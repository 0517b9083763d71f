"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


@contextmanager
def stopped_after(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Inject a failure after a call to ``method`` whose arguments satisfy ``when``, and expect the block to raise."""
    original = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        result = original(*args, **kwargs)
        if when(*args):
            raise RuntimeError("stopped by the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, call_then_fail)
        yield


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time in nanoseconds of each Parquet file under ``directory``, keyed by path."""
    mtimes = {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }
    assert mtimes, f"{directory} has no data files"
    return mtimes
