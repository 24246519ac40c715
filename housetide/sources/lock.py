"""A lease-based folder lock that requires only the file system and expires after a crash."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from housetide.sources.storage import Storage

LEASE_SECONDS = 300.0


class LocationBusyError(RuntimeError):
    """Raised when another run holds the lock on the location."""


@contextmanager
def exclusive(
    storage: Storage, folder: str, lease: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive lock on a folder for the block, or raise ``LocationBusyError``.

    Each run writes its own lock file before checking for others, so if two runs race, at least one
    backs off, even on object stores without atomic creation. A heartbeat thread renews the lease
    while the lock is held. A lock file left by a killed run expires after ``lease`` seconds.
    """
    lock_file = storage.new_path(f"{folder}/_lock-")
    released = Event()

    def renew_lease() -> None:
        while not released.wait(lease / 5):
            storage.write_text(lock_file.path)

    storage.write_text(lock_file.path)
    heartbeat = Thread(target=renew_lease, daemon=True)
    heartbeat.start()
    try:
        for other in storage.glob(f"{folder}/_lock-*"):
            remaining = other.modified + lease - time.time()
            if lock_file.token not in other.name and remaining > 0:
                raise LocationBusyError(
                    f"another run holds {other.path}; if it was killed, retry in {remaining:.0f} s"
                )
        yield
    finally:
        released.set()
        heartbeat.join()
        lock_file.discard()
