"""End-to-end jobs: each reads its tables from a store location and returns a DataFrame.

Every public function here takes ``(spark, store)`` (plus keyword options) so
it can be scheduled as a job or called from a notebook. Jobs that produce a
table also write it; the location is an argument.
"""
