"""Search job: run a read-only keyword search on the published hierarchy."""

import logging

from firmtree.errors import InputError
from firmtree.jobs.search_index import SearchIndex
from firmtree.plans.search import (
    DEFAULT_CAP,
    SearchResult,
    fits_in_page,
    search_branches,
)
from firmtree.sources.warehouse import BRANCHES, Warehouse

logger = logging.getLogger(__name__)


def search(
    warehouse: Warehouse, keyword: str | None, cap: int | None = DEFAULT_CAP
) -> SearchResult:
    """Return the first ``cap`` branches that match ``keyword``, and their groups' footprint.

    Uses the search index if it is up to date and ``cap`` fits in a page; otherwise scans the
    branches. No files or catalog entries are written, so searches can safely run concurrently.
    Raises ``NotPublishedError`` if no build has finished.
    """
    if cap is not None and cap < 0:
        raise InputError("The cap must not be negative.")
    if index := fits_in_page(cap) and SearchIndex.open(warehouse):
        result = index.search(keyword, cap)
    else:
        edition = warehouse.edition()
        result = search_branches(edition.table(BRANCHES), edition.links(), keyword, cap)
    logger.info("The keyword %r has %d hits.", keyword, result.hit_count)
    return result
