"""Analyses over the star schema.

Argument names follow one convention: ``trips`` holds the valid fact rows, ``facts`` all fact rows,
``staged`` the staged trips, ``sources`` the station id profiles, ``stations`` the station dimension
and ``dates`` the date dimension. Trips are aggregated before they are joined or windowed, so
unpartitioned windows only run over yearly, monthly or daily aggregates.
"""
