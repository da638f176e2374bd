"""DataFrame transformations.

There are two common inputs. ``sales`` holds validated rows (the six segments, an integer yearweek and a double
qty) as returned by `validation.select_valid_sales`; ``filled`` holds those rows after `gaps.fill_gaps`.
"""
