"""Integer state persisted alongside a table, in the names of empty marker files.

File creation is atomic on every file system, and markers need no Spark job to read or write.
"""

from collections.abc import Iterable

from starmart.lake.paths import StoragePath


class Marker:
    """A persisted high-water mark that never decreases."""

    def __init__(self, folder: StoragePath, name: str):
        self._files = folder / f"_{name}"

    @property
    def value(self) -> int | None:
        """The highest number recorded, or None if there is none."""
        names = self._files.child_names()
        return max(
            (int(name) for name in names if name.lstrip("-").isdigit()), default=None
        )

    def record(self, number: int) -> None:
        (self._files / f"{number:06d}").touch()


class LoadProgress(Marker):
    """Tracks the latest load in a numbered series that was applied to a folder."""

    def __init__(self, folder: StoragePath, series: str = "progress"):
        super().__init__(folder, series)

    def pending(self, load_numbers: Iterable[int]) -> list[int]:
        """Return the load numbers above the recorded high-water mark."""
        last_loaded = self.value
        return [
            number
            for number in load_numbers
            if last_loaded is None or number > last_loaded
        ]
