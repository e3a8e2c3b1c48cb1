"""The analytics: DataFrame-to-DataFrame functions over typed tables.

* ``dimensions`` -- one-row-per-key account and merchant tables
* ``accounts``   -- cohort labels, headcounts, the quota sample
* ``spending``   -- revenue and spend by hour, zone, account and cohort; the ledger
* ``merchants``  -- merchant revenue, directory, index and ranking
* ``joins``      -- purchases joined to accounts and merchants, orphans
* ``quality``    -- export batch audit, removal of repeated rows
* ``visits``     -- visit counts and sampled visit vectors
* ``similarity`` -- pairwise distances, exact and approximate nearest students
* ``clustering`` -- k-means clusters of students
* ``classifier`` -- cohort prediction from shopping
* ``ordering``   -- global row numbering without a single-task window
* ``splitting``  -- telling record kinds apart in mixed text
"""
