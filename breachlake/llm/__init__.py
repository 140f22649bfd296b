"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame functions; ``jobs`` applies them to the tables in a data
directory. Operators read only the columns they explicitly reference, so other input columns never
collide with intermediate ones. Columns added by an operator replace input columns of the same name.
"""
