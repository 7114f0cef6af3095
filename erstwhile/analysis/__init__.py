"""Analytics over a table's history and change feed."""
