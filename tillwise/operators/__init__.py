"""DataFrame-to-DataFrame transformations.

Many accept `by`, a list of grouping columns. Each group is analysed independently within the same job,
and null keys form their own group.
"""
