"""Lease-based distributed write locks, backed by a shared folder or a database table."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from math import inf
from types import MappingProxyType
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql.types import TimestampType

from ordermart.files import Location
from ordermart.sources.database import Database

logger = logging.getLogger(__name__)

# A ticket that has not been renewed for this long is assumed to belong to a crashed run and is ignored. The lease
# is shorter than the typical two-minute scheduler retry delay.
LEASE_SECONDS = 100


class LockHeld(RuntimeError):
    """Raised when another run holds the lock on the destination."""


class LeaseLost(LockHeld):
    """Raised when this run's lease has expired, so another run may have acquired the lock."""


class Lock(ABC):
    """A lock backend that stores one ticket for each run contending for a destination."""

    @property
    @abstractmethod
    def name(self) -> str: ...

    @abstractmethod
    def ticket(self) -> AbstractContextManager[str]:
        """Create a ticket and remove it when the context exits."""

    @abstractmethod
    def touch(self, ticket: str) -> None: ...

    @abstractmethod
    def times(self) -> dict[str, float]:
        """Return each ticket's last renewal time in seconds, according to the backend's clock."""


@dataclass(frozen=True)
class FolderLock(Lock):
    folder: Location

    @property
    def name(self) -> str:
        return self.folder.path

    @contextmanager
    def ticket(self) -> Iterator[str]:
        with self.folder.temporary_file() as file:
            yield file.name

    def touch(self, ticket: str) -> None:
        (self.folder / ticket).write_text()

    def times(self) -> dict[str, float]:
        return self.folder.modification_times()


@dataclass(frozen=True)
class TableLock(Lock):
    database: Database
    table: str

    @property
    def name(self) -> str:
        return self.table

    @contextmanager
    def ticket(self) -> Iterator[str]:
        ticket = uuid4().hex
        timestamp_type = self.database.type_name(TimestampType())
        self.database.create_if_absent(
            self.table,
            f"ticket CHAR(32) NOT NULL, touched_at {timestamp_type} NOT NULL",
        )
        self.database.run_transaction(
            [f"INSERT INTO {self.table} VALUES ('{ticket}', CURRENT_TIMESTAMP)"]
        )
        try:
            yield ticket
        finally:
            self.database.run_transaction(
                [f"DELETE FROM {self.table} WHERE ticket = '{ticket}'"]
            )

    def touch(self, ticket: str) -> None:
        statement = f"UPDATE {self.table} SET touched_at = CURRENT_TIMESTAMP WHERE ticket = '{ticket}'"
        self.database.run_transaction([statement])

    def times(self) -> dict[str, float]:
        with self.database.connection() as connection:
            rows = connection.createStatement().executeQuery(
                f"SELECT ticket, touched_at FROM {self.table}"
            )
            return {
                rows.getString(1): rows.getTimestamp(2).getTime() / 1000
                for _ in iter(rows.next, False)
            }


class _Lease:
    """A renewable lease on a lock. It expires permanently if any gap between renewals reaches the lease duration."""

    def __init__(self, lock: Lock, ticket: str, seconds: float, renewed_at: float):
        self.lock = lock
        self.ticket = ticket
        self.seconds = seconds
        self.renewed_at = renewed_at
        self.lost = False
        self._renewing = threading.Lock()

    def renew(self) -> None:
        with self._renewing:
            if not self.lost:
                self.lock.touch(self.ticket)
                now = self.lock.times().get(self.ticket, inf)
                self.lost, self.renewed_at = now - self.renewed_at >= self.seconds, now

    @contextmanager
    def kept_alive(self) -> Iterator[None]:
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while not stop_event.wait(self.seconds / 4):
                try:
                    self.renew()
                except Py4JJavaError:
                    logger.warning(
                        "could not renew the lease on %s", self.lock.name, exc_info=True
                    )

        thread = threading.Thread(target=run_heartbeat, daemon=True)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()


_held_locks: ContextVar[Mapping[Lock, _Lease]] = ContextVar(
    "held_locks", default=MappingProxyType({})
)


@contextmanager
def _hold_lock(lock: Lock, lease_seconds: float) -> Iterator[None]:
    # Each run writes its ticket before checking for others, so at least one of two concurrent runs detects the
    # conflict and aborts. Unlike create-if-absent, this also works on object stores.
    with lock.ticket() as ticket:
        renewal_times = lock.times()
        now = renewal_times.pop(ticket)
        if any(
            now - renewed_at < lease_seconds for renewed_at in renewal_times.values()
        ):
            raise LockHeld(f"another run holds {lock.name}")
        lease = _Lease(lock, ticket, lease_seconds, now)
        token = _held_locks.set({**_held_locks.get(), lock: lease})
        try:
            with lease.kept_alive():
                yield
        finally:
            _held_locks.reset(token)


@contextmanager
def exclusive(*locks: Lock, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire all ``locks`` for the block, or raise ``LockHeld``. Locks are reentrant within a run."""
    with ExitStack() as stack:
        for lock in locks:
            if lock not in _held_locks.get():
                stack.enter_context(_hold_lock(lock, lease_seconds))
        yield


def confirm_leases() -> None:
    """Renew every lease this run holds, or raise ``LeaseLost``. Called immediately before each commit."""
    for lock, lease in _held_locks.get().items():
        lease.renew()
        if lease.lost:
            raise LeaseLost(
                f"the lease on {lock.name} ran out, so this run may not commit"
            )
