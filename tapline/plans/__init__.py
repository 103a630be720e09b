"""The record-tracing jobs.

Each job module holds DataFrame functions for its tap, trace and result
(and traces through the result where one is defined), functions that read
the job's tables from a folder and return those DataFrames, and a ``save``
that writes the outputs the job is run for.  ``building_blocks`` runs the
steps the jobs are made of on their own, ``synthetic_inputs`` generates
seeded stand-ins for the input tables, and ``overhead`` measures what
tracing costs.
"""
