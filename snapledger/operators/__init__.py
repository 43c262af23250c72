"""Generic DataFrame operators for keyed, periodic full snapshots.

They take column names as parameters and know nothing of the price
catalogue, so they apply to any catalogue that arrives as full snapshots.
"""
