"""Reports, implemented as functions that take DataFrames and return a DataFrame.

Results depend on the input grain, so parameter names indicate which grain is expected:

* ``sightings``: cleaned listing rows, including duplicates (``operators.listings.clean_listings``)
* ``listings``: one row per vehicle and first advertised date (``dedupe_listings``)
* ``vehicles``: one row per vehicle (``dedupe_vehicles``)
* ``messages``: raw topic messages, before decoding
"""
