"""DataFrame-to-DataFrame transformations. None of them reads or references a table path."""
