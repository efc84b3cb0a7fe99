"""Running independent Spark jobs side by side.

Writes that do not depend on each other - one table per entity, or the five marts - are
submitted from a small thread pool so their jobs share the cluster instead of queueing;
each job still plans and shuffles on its own.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from ..schemas import ENTITIES, Entity


def one_by_one(tasks: list[Callable[[], object]]) -> None:
    for t in tasks:
        t()


def together(tasks: list[Callable[[], object]], width: int = 8) -> None:
    """Run independent tasks as concurrent Spark jobs; re-raise the first failure."""
    if len(tasks) <= 1:
        one_by_one(tasks)
        return
    with ThreadPoolExecutor(max_workers=min(width, len(tasks))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def levels(entities: list[Entity]) -> list[list[Entity]]:
    """Entities grouped so that every parent sits in an earlier group than its children."""
    depth: dict[str, int] = {}
    for e in ENTITIES:
        depth[e.name] = depth[e.parent] + 1 if e.parent else 0
    out: dict[int, list[Entity]] = {}
    for e in entities:
        out.setdefault(depth[e.name], []).append(e)
    return [out[k] for k in sorted(out)]
