"""Named jobs: the warehouse models, analytical queries, table layouts and loads.

Each job takes a session and the folder of a data set and returns a
DataFrame. Jobs that write tables put them in a fresh run folder under
the session's shared folder (see :mod:`ridelake.session`).
"""
