"""Analyses implemented as DataFrame transformations.

Most are lazy. Those that iterate, choose a plan based on the data or reuse a result evaluate that
part eagerly and materialize it in the shared scratch space.
"""
