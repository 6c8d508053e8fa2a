"""Table filtering, sorting, pagination, faceting and ad hoc SQL."""
