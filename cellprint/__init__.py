"""cellprint: fingerprint location and radio-quality diagnosis of mobile-network
measurement reports, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for the delivered layouts (delimited report text, vendor
  RTT lines, wide payload lines, control-character quality lines, the prebuilt
  fingerprint file, region lists, headered training reports).
* ``functions`` - column expressions (coordinate truncation, grid snapping,
  great-circle distance, similarity scores, map merging, cause names).
* ``operators`` - DataFrame-to-DataFrame steps (report assembly, fingerprint
  building, candidate matching, densest-grid answers, quality features, the
  random-forest classifier, profiles and small aggregates).
* ``plans``     - end-to-end jobs over a folder of tables, each ``job(spark, root)``.
* ``streaming`` - Structured Streaming forms of the location and quality jobs.
"""

__version__ = "0.1.0"
