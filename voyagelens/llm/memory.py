"""Memory of Python workers, which stay alive for other work when a task ends."""

import ctypes

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the machine; the C library would else keep it for this process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
