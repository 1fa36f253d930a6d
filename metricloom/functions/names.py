"""Column names for metrics."""

from __future__ import annotations

from collections.abc import Iterable


def disambiguate_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    """Append underscores to names that are empty or would collide under Spark's case-insensitive resolution.

    Suffixed names never collide with other input names, so names without a conflict are left unchanged.
    """
    names, used_names, unique_names = (
        list(names),
        {name.lower() for name in reserved_names},
        [],
    )
    requested_names = {name.lower() for name in names}
    for name in names:
        if not name or name.lower() in used_names:
            name += "_"
            while name.lower() in used_names or name.lower() in requested_names:
                name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names
