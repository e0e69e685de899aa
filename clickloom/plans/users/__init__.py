"""User activity, profile history and account linking."""
