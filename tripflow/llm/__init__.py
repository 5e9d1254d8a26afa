"""Jobs that prepare a text corpus for training language models.

Each module is one operator with a function over DataFrames, and one job that
applies it to the tables of a folder.  Nothing else in the library needs this
package.
"""
