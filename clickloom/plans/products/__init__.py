"""Category, product, order and search analytics."""
