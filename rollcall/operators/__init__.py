"""Transformations from DataFrames to DataFrames.

Most are lazy. Those that iterate, or that need one result several times, write it to scratch space
and so already run jobs when they are called.

Inputs may hold exact copies of rows. An operator first narrows a table to the columns it needs
and removes copies only where they would change its result. Arguments are named for their shape:

``mps``, ``voting_meta``
    the silver tables of those names
``ballots``, ``list_choices``
    flat rows with a raw ``club`` and ``vote``
``packed``
    ballots as bitmaps of members, from :func:`rollcall.operators.packing.pack`
``electronic``
    the packed ballots of the votings that count, from :func:`rollcall.operators.lines.electronic_only`
``tallied``
    ``electronic`` beside each group's tally, from :func:`rollcall.operators.lines.with_tallies`
``lined``
    ``electronic`` beside each club's tally, from :func:`rollcall.operators.lines.with_own_line`
``choices``
    ``electronic`` narrowed to cast ballots, without clubs
"""
