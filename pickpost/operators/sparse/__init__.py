"""Exact correlation-based top-k lists for catalogues that grow with the data.

Scale each item's ratings ``r`` to ``z = r * scale`` and let ``offset = total * scale / sqrt(users)``.
The Pearson correlation over all users, with missing ratings as 0, is then

    corr(i, j) = sum of z(v, i) * z(v, j) over their co-raters v  -  offset(i) * offset(j)

So the model is one sparse row of products per item, and a score is a weighted sum of those rows minus
a multiple of the offsets. Neither the dense item-item matrix nor the user-item matrix is materialized.

* ``model``: the scaled ratings, and the sparse rows computed from them by a join and an aggregation.
* ``heads``: truncates the long rows of popular items to their strongest entries, and bounds the rest.
* ``tiles``: joins blocks of profiles to their model rows and sums them.
* ``placement``: co-locates profiles that share raters in one block when there are too many rows to replicate.
* ``leftovers``: falls back to plain joins for lists that may include items with no co-raters.
* ``lists``: the entry points, which verify that a list is exact or search deeper.
"""
