"""DataFrame transformations shared by batch and streaming jobs. None writes to a table.

General-purpose building blocks:
    ``keyed``, ``skew``, ``timeline``, ``medians``, ``components``, ``stacking``
Change data capture (CDC):
    ``envelope``, ``changes``, ``history``, ``audits``, ``reconcile``
Data quality:
    ``quality``, ``profiles``, ``drift``, ``spellings``, ``rejections``
Reports on orders and traffic:
    ``lifecycle``, ``revenue``, ``sketches``
Webhooks and contacts:
    ``webhooks``, ``contacts``, ``identity``
Files:
    ``layout``, ``inventory``
"""
