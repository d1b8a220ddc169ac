"""Licence texts and notices, in their published wording and punctuation.

Each entry is a licence (its SPDX name where it has one) and sentences that
follow each other in its text or notice; others may stand between them.
"""

from __future__ import annotations

_BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.",
]
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to "
              "endorse or promote products derived from this software without specific prior written "
              "permission.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so, subject to the following conditions:")
_MIT_CONDITION = ("The above copyright notice and this permission notice shall be included in all copies "
                  "or substantial portions of the Software.")


_FREE = "Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is " \
        "hereby granted"
_APPEAR = "provided that the above copyright notice and this permission notice appear in all copies."


def _gnu() -> list[tuple[str, str]]:
    """Notices in source files, whose punctuation varies, and the full texts, which end with a notice."""
    found = []
    for short, name, versions in (
            ("GPL", "General", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
            ("LGPL", "Library General", {"2": "June 1991"}),
            ("LGPL", "Lesser General", {"2": "", "2.1": "February 1999", "3": "29 June 2007"}),
            ("AGPL", "Affero General", {"3": "19 November 2007"})):
        for version, date in versions.items():
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            licence, by = f"GNU {name} Public License", "as published by the Free Software Foundation"
            change = "you can redistribute it and/or modify it under the terms of the"
            title = f"{licence.upper()}\nVersion {version}, {date}"
            for number in dict.fromkeys([version, spdx.split("-")[1]]):
                for mark in (";", ","):
                    later = [f"{change} {licence} {by}{mark} either version {number} of the License, or (at "
                             "your option) any later version."]
                    if short == "GPL" and version == "1":
                        later.append(f"{change} {licence} {by}{mark} either version 1, or (at your option) any "
                                     "later version.")
                    for notice in later:
                        found.append((f"{spdx}-or-later", notice))
                        if date:
                            found.append((f"{spdx}-only", f"{title}\n\n{notice}"))
                    found.append((f"{spdx}-only", f"{change} {licence} {by}{mark} version {number} of the License."))
                    found.append((f"{spdx}-only", f"{change} {licence} {by}{mark} version {number}."))
                found += [(f"{spdx}-only", f"{change} {licence}{mark} version {number}{end}")
                          for mark in ("", ",") for end in (".", f", {by}.", f" {by}.")]
                for form in (f"{licence}, version {number}", f"{licence} v{number}", f"GNU {short} version {number}",
                             f"GNU {short} v{number}", f"{short} version {number}", f"{short} v{number}",
                             f"{short}v{number}", f"{short}-{number}"):
                    found.append((f"{spdx}-only", f"Licensed under the {form}."))
                    found += [(f"{spdx}-or-later", f"Licensed under the {form}{later}.")
                              for later in (" or later", " or any later version", " or (at your option) any later version")]
            if date:
                found.append((f"{spdx}-only", title))
    return found


def _creative_commons() -> list[tuple[str, str]]:
    """Notices and titles of the six licences in all their versions."""
    found = []
    for short, names in {
            "BY": ["Attribution"],
            "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
            "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
            "BY-NC": ["Attribution-NonCommercial"],
            "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
            "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                         "Attribution-Noncommercial-No Derivative Works"]}.items():
        for version, scopes in {"4.0": ["International"], "3.0": ["Unported", "United States"],
                                "2.5": ["Generic"], "2.0": ["Generic"], "1.0": ["Generic"]}.items():
            spdx = f"CC-{short}-{version}"
            found += [(spdx, f"Licensed under {form}.")
                      for form in (f"CC {short} {version}", f"CC {short} {version} license",
                                   f"Creative Commons {short} {version}", f"Creative Commons {short} {version} license")]
            for name in names:
                for scope in scopes:
                    full = f"{name} {version} {scope}"
                    found += [(spdx, full), (spdx, f"Creative Commons {full}"),
                              (spdx, f"Creative Commons {full} License"),
                              (spdx, f"Creative Commons {full} Public License"),
                              (spdx, f"Licensed under {full}."),
                              (spdx, f"Licensed under a Creative Commons {full}."),
                              (spdx, f"Licensed under a Creative Commons {full} License."),
                              (spdx, f"Licensed under a Creative Commons {full} Public License.")]
                found += [(spdx, f"Licensed under a Creative Commons {name} {version}."),
                          (spdx, f"Licensed under a Creative Commons {name} {version} License.")]
    return found


# What notices call a licence: "Licensed under the ...".
_NAMES = {
    "MIT": ["MIT License", "MIT", "MIT Licence", "Expat License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License",
                   "Apache 2.0", "Apache-2.0 License", "Apache Software License, Version 2.0", "Apache License v2",
                   "Apache License, Version 2", "Apache 2 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause", "2-Clause BSD License", "Simplified BSD License",
                     "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "ISC": ["ISC License", "ISC"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0",
                "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0 License"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, Version 1.0",
                "Eclipse Public License v. 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License v. 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense", "Unlicense License"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0", "CC0", "Creative Commons Zero v1.0 Universal",
                "Creative Commons CC0 1.0 Universal Public Domain Dedication",
                "CC0 1.0 Universal Public Domain Dedication", "Creative Commons CC0 1.0 Universal License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1", "SIL Open Font License 1.1"],
}
_EPL = "Made available under the terms of the Eclipse Public License"

TEXTS = [
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITION}"),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITION.replace('shall', '(including the next paragraph) shall')}"),
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT-0", _MIT_GRANT.replace(", subject to the following conditions:", ".")),
    ("BSD-4-Clause", " ".join([*_BSD, "All advertising materials mentioning features or use of this software must "
                               "display the following acknowledgement:", _BSD_NAMES])),
    ("BSD-3-Clause", " ".join([*_BSD, _BSD_NAMES])),
    ("BSD-2-Clause", " ".join(_BSD)),
    ("Apache-2.0", "Apache License\nVersion 2.0, January 2004\n\nLicensed under the Apache License, Version 2.0 "
                   "(the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License\nVersion 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    *_gnu(),
    ("LGPL-3.0-only", "This version of the GNU Lesser General Public License incorporates the terms and conditions "
                      "of version 3 of the GNU General Public License, supplemented by the additional permissions "
                      "listed below."),
    ("MPL-2.0", "Mozilla Public License Version 2.0\n\nThis Source Code Form is subject to the terms of the Mozilla "
                "Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE\nVersion 1.1"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-1.0", f"{_EPL} v1.0 which accompanies this distribution, and is available at "
                "http://www.eclipse.org/legal/epl-v10.html"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    *[("EPL-2.0", f"{_EPL} {version} which {at} http{s}://www.eclipse.org/legal/epl-{page}")
      for version in ("2.0", "v. 2.0", "v2.0") for s in ("", "s") for page in ("2.0", "2.0/", "v20.html")
      for at in ("is available at", "accompanies this distribution, and is available at")],
    *[("ISC", f"{_FREE.format(also)}, {_APPEAR}") for also in ("and/or", "and")],
    *[("0BSD", f"{_FREE.format(also)}.") for also in ("and/or", "and")],
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
                  "modify, publish, use, compile, sell, or distribute this software, either in source code form or as "
                  "a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                "neighboring rights to this software to the public domain worldwide."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("OFL-1.1", "Licensed under the SIL Open Font License, Version 1.1. SIL OPEN FONT LICENSE\n"
                "Version 1.1 - 26 February 2007"),
    ("OFL-1.1", "SIL OPEN FONT LICENSE\nVersion 1.1 - 26 February 2007"),
    *[(f"GFDL-{version}-only", f"GNU Free Documentation License\nVersion {version}, {date}")
      for version, date in (("1.1", "March 2000"), ("1.2", "November 2002"), ("1.3", "3 November 2008"))],
    *[(f"GFDL-{version}-or-later", "Permission is granted to copy, distribute and/or modify this document under the "
       f"terms of the GNU Free Documentation License, Version {version} or any later version published by the Free "
       "Software Foundation;") for version in ("1.1", "1.2", "1.3")],
    *[(licence, f"Licensed under the {name}.") for licence, names in _NAMES.items() for name in names],
    *_creative_commons(),
    ("all-rights-reserved", "All rights reserved."),
]
