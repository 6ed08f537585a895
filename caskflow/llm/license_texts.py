"""Names and wordings that put a text under a licence."""

from collections.abc import Iterator

CC_VERSIONS = ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0")

# Identifier, names, and versions.  A notice that names no version gets the identifier alone.
NAMES = (
    ("MIT", ("MIT", "Expat"), ()),
    ("MIT-0", ("MIT-0", "MIT No Attribution", "MIT Zero"), ()),
    ("X11", ("X11", "MIT/X11", "X Consortium"), ()),
    ("ISC", ("ISC",), ()),
    ("BSD", ("BSD",), ()),
    ("0BSD", ("0BSD", "BSD Zero Clause", "Zero-Clause BSD", "BSD 0-Clause"), ()),
    ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "BSD two-clause", "two-clause BSD", "Simplified BSD", "FreeBSD"), ()),
    ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "BSD three-clause", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"), ()),
    ("BSD-4-Clause", ("BSD 4-Clause", "4-Clause BSD", "BSD four-clause", "four-clause BSD", "Original BSD"), ()),
    ("Apache", ("Apache", "Apache License", "Apache Software License"), ("1.0", "1.1", "2.0")),
    ("GPL", ("GNU General Public License", "GNU General Public License (GPL)", "GNU GPL", "GPL"), ("1.0", "2.0", "3.0")),
    (
        "LGPL",
        ("GNU Lesser General Public License", "GNU Lesser General Public License (LGPL)", "Lesser General Public License", "GNU Lesser GPL",
         "Lesser GPL", "GNU Library General Public License", "GNU Library General Public License (LGPL)", "GNU LGPL", "LGPL"),
        ("2.0", "2.1", "3.0"),
    ),
    (
        "AGPL",
        ("GNU Affero General Public License", "GNU Affero General Public License (AGPL)", "Affero General Public License", "GNU Affero GPL",
         "Affero GPL", "GNU AGPL", "AGPL"),
        ("1.0", "3.0"),
    ),
    ("GFDL", ("GNU Free Documentation License", "GNU Free Documentation License (GFDL)", "GNU FDL", "GFDL"), ("1.1", "1.2", "1.3")),
    ("CC0-1.0", ("CC0", "CC0 1.0", "Creative Commons CC0", "Creative Commons CC0 1.0", "Creative Commons Zero", "Creative Commons Zero v1.0"), ()),
    ("CC-BY", ("CC BY", "Creative Commons Attribution", "Creative Commons BY"), CC_VERSIONS),
    ("CC-BY-SA", ("CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution Share-Alike", "Creative Commons BY-SA"), CC_VERSIONS),
    (
        "CC-BY-NC",
        ("CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution Non-Commercial", "Creative Commons BY-NC"),
        CC_VERSIONS,
    ),
    (
        "CC-BY-ND",
        ("CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs", "Creative Commons Attribution No Derivatives",
         "Creative Commons BY-ND"),
        CC_VERSIONS,
    ),
    (
        "CC-BY-NC-SA",
        ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike", "Creative Commons Attribution Non-Commercial Share-Alike",
         "Creative Commons BY-NC-SA"),
        CC_VERSIONS,
    ),
    (
        "CC-BY-NC-ND",
        ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs",
         "Creative Commons Attribution Non-Commercial No Derivatives", "Creative Commons BY-NC-ND"),
        CC_VERSIONS,
    ),
    ("MPL", ("Mozilla Public License", "Mozilla Public License (MPL)", "MPL"), ("1.0", "1.1", "2.0")),
    ("EPL", ("Eclipse Public License", "Eclipse Public License (EPL)", "EPL"), ("1.0", "2.0")),
    ("CDDL", ("Common Development and Distribution License", "Common Development and Distribution License (CDDL)", "CDDL"), ("1.0", "1.1")),
    ("EUPL", ("European Union Public Licence", "European Union Public License", "EUPL"), ("1.0", "1.1", "1.2")),
    ("Artistic", ("Artistic License", "Artistic"), ("1.0", "2.0")),
    ("BSL-1.0", ("Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"), ()),
    ("Zlib", ("zlib", "zlib/libpng"), ()),
    ("Unlicense", ("Unlicense",), ()),
    ("WTFPL", ("WTFPL", "Do What The Fuck You Want To Public License"), ()),
)

# Words before a licence's name that apply it; those in braces cannot be missing.
OPENINGS = (
    "licensed {under} the",
    "licensed {under}",
    "released {under} the",
    "released {under}",
    "{under} the terms of the",
    "this work is licensed {under} a",
    "this work is licensed {under} the",
    "this work is licensed {under}",
    "subject to the {terms} of the",
    "this source code form is subject to the {terms} of the",
    "SPDX License {Identifier}",
)

# Words after a name that belong to it, and those that say that only something similar is meant.
CLOSINGS = "license licence public international unported universal generic"
SIMILAR = "style like compatible"

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so"
)
MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in "
    "all copies or substantial portions of the Software."
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
BSD_ADVERTISING = (
    " 3. All {advertising materials mentioning features} or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
BSD_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote} "
    "products derived from this software without specific prior written permission."
)
MIT_DISCLAIMER = (
    ' The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to '
    "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
    "authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, "
    "tort or otherwise, arising from, out of or in connection with the Software or the use or other dealings in the "
    "Software."
)
GNU_TERMS = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the {{GNU {2}General Public License}} as "
    "published by the Free Software Foundation{3} {{version {4}}} of the License, or (at your option) any later version."
)

# Identifier and full terms.  Words in braces tell a licence from its relatives: they must all be there, with nothing between them.
TERMS = (
    ("MIT", MIT_GRANT + MIT_CONDITION),
    ("MIT-0", MIT_GRANT),
    (
        "X11",
        MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER + " Except as contained in this notice, the name of the X Consortium shall not be {used in "
        "advertising or otherwise to promote the sale}, use or other dealings in this Software without prior written authorization.",
    ),
    ("JSON", MIT_GRANT + MIT_CONDITION + " The Software shall be used for {Good, not Evil}."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice {appear in all copies}.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ),
    (
        "HPND",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without "
        "fee is hereby granted, provided that the above copyright notice appear in all copies and that both that "
        "copyright notice and this permission notice appear in {supporting documentation}.",
    ),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_ENDORSEMENT),
    ("BSD-4-Clause", BSD_CONDITIONS + BSD_ADVERTISING + BSD_ENDORSEMENT),
    ("GPL-1.0", GNU_TERMS.format("program", ";", "", "; either", 1)),
    ("GPL-2.0", GNU_TERMS.format("program", ";", "", "; either", 2)),
    ("GPL-3.0", GNU_TERMS.format("program", ":", "", ", either", 3)),
    ("LGPL-2.0", GNU_TERMS.format("library", ";", "Library ", "; either", 2)),
    ("LGPL-2.1", GNU_TERMS.format("library", ";", "Lesser ", "; either", 2.1)),
    ("LGPL-3.0", GNU_TERMS.format("program", ":", "Lesser ", ", either", 3)),
    ("AGPL-3.0", GNU_TERMS.format("program", ":", "Affero ", ", either", 3)),
    (
        "Apache-2.0",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the {Mozilla Public License Version 1.1} (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "v1.0} which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the {Eclipse Public License "
        "2.0} which is available at https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must "
        "not be misrepresented; you must not claim that you wrote the original software.",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        ' accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties"
        " to whom the Software is furnished to do so.",
    ),
)

# Words too common to suggest a licence by themselves.
COMMON_WORDS = frozenset(
    "a above all an and any are as at be by conditions copy file following for form free from in is it list may met not of on or "
    "other person persons program shall source that the this to under use v version whom with without work you http www org "
    "1 2 3 4 0".split()
)


def spelled_names() -> Iterator[tuple[str, str]]:
    """Every identifier with each way to write its name and version."""
    for identifier, names, versions in NAMES:
        for name in names:
            yield identifier, name
            for version in versions:
                for number in {version, version.removesuffix(".0")}:
                    for form in ("{0} {1}", "{0} v{1}", "{0} v. {1}", "{0}v{1}", "{0} version {1}", "version {1} of the {0}"):
                        yield f"{identifier}-{version}", form.format(name, number)
