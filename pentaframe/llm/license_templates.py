"""Templates for license detection, as ``(label, phrase)`` pairs."""

# License names, matched wherever their words appear consecutively.
LICENSE_NAMES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Distinctive sentences and short identifiers from the standard license notices.
LICENSE_NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "GNU GPL"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("all-rights-reserved", "All rights reserved"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("bsd", "SPDX-License-Identifier: BSD"),
)
