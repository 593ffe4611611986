"""A single-writer lease on a folder, for any storage with consistent listings.

A writer creates a claim file and then checks for others, so if two writers race, at least one sees
the other and backs off. Claims have a TTL and are renewed by a heartbeat thread, so a killed
writer's claim expires automatically. Clock skew must be well below the TTL.
"""

import random
import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress

from wavebook import storage

LEASE_SECONDS = 60.0

_RENEWALS_PER_LEASE = 20


class LeaseError(RuntimeError):
    """Another writer is at work, or may be because this one's claim has lapsed."""


class Lease:
    """A lease backed by claim files in ``folder``. Threads sharing an instance are one writer."""

    def __init__(self, folder: str):
        self._folder = folder
        self._lock = threading.Lock()
        self._n_holders = 0
        self._tenure = ExitStack()
        self._expiry = 0.0

    @contextmanager
    def held(self, patience: float = 0) -> Iterator[bool]:
        """Hold the lease within the block. Reentrant; yields whether this is the outermost hold.

        Waits for a dead writer's claim to expire, or up to ``patience`` seconds for an active one.
        """
        with self._lock:
            if is_outermost := not self._n_holders:
                self._tenure.enter_context(self._acquired(patience))
            self._n_holders += 1
        try:
            yield is_outermost
        finally:
            with self._lock:
                self._n_holders -= 1
                if not self._n_holders:
                    self._tenure.close()

    def confirm(self) -> None:
        """Raise LeaseError unless the lease has been held continuously since it was acquired."""
        if time.time() >= self._expiry:
            raise LeaseError(f"The claim in {self._folder} has lapsed")

    @contextmanager
    def _acquired(self, patience: float) -> Iterator[None]:
        deadline = time.time() + patience
        while True:
            self._await_vacancy(deadline)
            with storage.temporary_file(self._folder, ".json") as claim_path:
                self._expiry = _write_claim(claim_path)
                if self._claims().keys() == {claim_path}:
                    with self._renewing(claim_path):
                        yield
                    return
            time.sleep(random.uniform(0, _renewal_interval_seconds()))

    def _await_vacancy(self, deadline: float) -> None:
        initial_claims = self._claims()
        while claims := self._claims():
            has_active_writer = not claims.items() <= initial_claims.items()
            if has_active_writer and time.time() >= deadline:
                raise LeaseError(f"Another writer holds a claim in {self._folder}")
            time.sleep(_renewal_interval_seconds() / 10)

    def _claims(self) -> dict[str, float]:
        """Return the expiry time of each unexpired claim, keyed by path."""
        paths = (f"{self._folder}/{name}" for name in storage.list_names(self._folder))
        expiries = {
            path: storage.read_json(path) or 0
            for path in paths
            if path.endswith(".json")
        }
        return {
            path: expiry for path, expiry in expiries.items() if expiry > time.time()
        }

    def _renew(self, claim_path: str) -> None:
        expiry = _write_claim(claim_path)
        # Ignore a renewal that completes after expiry, as another writer may have held the lease.
        if time.time() < self._expiry:
            self._expiry = expiry

    @contextmanager
    def _renewing(self, claim_path: str) -> Iterator[None]:
        released = threading.Event()

        def keep_alive() -> None:
            while (
                not released.wait(_renewal_interval_seconds())
                and time.time() < self._expiry
            ):
                with suppress(OSError):
                    self._renew(claim_path)

        heartbeat_thread = threading.Thread(target=keep_alive, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
            self._expiry = 0.0


def _write_claim(path: str) -> float:
    """Write a claim valid for ``LEASE_SECONDS`` from now and return its expiry time."""
    expiry = time.time() + LEASE_SECONDS
    storage.write_json(path, expiry)
    return expiry


def _renewal_interval_seconds() -> float:
    return LEASE_SECONDS / _RENEWALS_PER_LEASE
