"""Ready-made jobs and reports: each is a function of ``(spark, folder)`` returning a DataFrame.

``text`` cleans and tokenises, ``model`` trains and evaluates the classifier,
``feed`` filters, reports on and scores the post feed, ``opinions`` mines
phrases from stored posts, ``streams`` runs the streaming jobs and ``jobs``
holds the end-to-end training and single-author scoring jobs.
"""
