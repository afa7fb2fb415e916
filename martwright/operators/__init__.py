"""Data warehousing techniques implemented as DataFrame transformations.

All operators follow these conventions:

* Validity intervals include ``valid_from`` and exclude ``valid_to``; a null ``valid_to`` means open-ended.
* Among changes with the same key and timestamp, the highest sequence number wins.
* Comparisons and grouping are null-safe, so an update to null counts as a change.
* Facts with no matching dimension member are kept and assigned the unknown key -1.
* Operators never read the system clock; cutoffs are passed as arguments.
* Column names that start with an underscore are reserved for intermediate results.
"""
