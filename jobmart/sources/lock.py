"""A lease-based lock on shared storage that prevents concurrent writes by scheduled runs."""

import logging
import os
import random
import socket
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from jobmart.sources.storage import CommitLog, Location, ManagedLocation

log = logging.getLogger(__name__)

STALE_AFTER_SECONDS = 900
_LEASE_PREFIX = "lease"


class LockHeldError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def writer_lock(
    folder: Location, stale_after: float = STALE_AFTER_SECONDS
) -> Iterator[None]:
    """Hold the lock in ``folder`` for the duration of the block, or raise :class:`LockHeldError`.

    Each run writes its own lease file before checking for others, so at least one of two concurrent
    runs detects the other, even on storage without exclusive file creation. The holder renews its
    lease periodically. A lease is stale if it has not been renewed for ``stale_after`` seconds, or
    if it belongs to a process on this host that has exited.
    """
    lease = ManagedLocation(
        folder, f"{_LEASE_PREFIX}@{socket.gethostname()}@{os.getpid()}@"
    )
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(stale_after / 5):
            try:
                lease.write_text("")
            except Exception:
                log.exception("could not renew %s; trying again later", lease)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    lease.write_text("")
    heartbeat_thread.start()
    try:
        stale_cutoff = lease.modified_at() - stale_after
        for name, renewed_at in folder.modification_times().items():
            if name == lease.name or not name.startswith(f"{_LEASE_PREFIX}@"):
                continue
            if renewed_at >= stale_cutoff and not _is_holder_known_dead(name):
                raise LockHeldError(f"another run holds {folder}/{name}")
            log.warning("taking over from the stale lock %s/%s", folder, name)
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease.remove()


def publish_if_no_conflict(
    commit_log: CommitLog, expected_commits: list[str], attempt: str
) -> bool:
    """Publish ``attempt`` only if the commit log still matches ``expected_commits``.

    Returns whether it was published. The check and the commit marker write happen under a lock,
    so exactly one of several concurrent writers succeeds.
    """
    with ExitStack() as stack:
        while True:
            try:
                stack.enter_context(writer_lock(commit_log.root / "_publishing"))
                break
            except LockHeldError:
                time.sleep(random.uniform(0.05, 0.5))
        can_publish = commit_log.published() == expected_commits
        if can_publish:
            commit_log.publish(attempt)
        return can_publish


def _is_holder_known_dead(lease_name: str) -> bool:
    _, host, process_id, _ = lease_name.split("@")
    if host != socket.gethostname():
        return False
    try:
        os.getpgid(int(process_id))
    except ProcessLookupError:
        return True
    return False
