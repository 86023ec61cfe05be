"""Models that impute missing data or score grids and stores.

Each supervised job holds out about 20% of its rows by id and predicts those too, so its accuracy
can be evaluated directly from its output.
"""
