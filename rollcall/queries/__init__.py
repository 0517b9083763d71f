"""Ready-made queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Those that need only members, votings and ballots also accept a silver folder, and those that depend on
the ``rules`` take them as a further argument. Queries that store something return what they read back.
Sketches, reports, models and streams go to a ``store_dir`` if one is given, and else to scratch space.
To keep silver and gold tables, call the jobs in :mod:`rollcall.plans` with folders of your own.
"""
