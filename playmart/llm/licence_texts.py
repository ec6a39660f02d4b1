"""Wordings by which texts name their licence, by SPDX identifier.

Short licences stand here with their terms, long ones with their titles and
the notices they ask for.
"""

SPDX_IDS = [
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0",
    "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT", "MPL-2.0", "Unlicense", "Zlib",
]

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

BSD_2 = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

APACHE_2 = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""

MPL_2 = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

UNLICENSE = "This is free and unencumbered software released into the public domain."

GNU = """
you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version.
"""

#: The GNU licences: identifier, name, version and date of publication.
GNU_LICENCES = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]

NOTICES = [
    ("MIT", MIT),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT license"),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", "governed by a BSD-style license"),
    ("Apache-2.0", APACHE_2),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", MPL_2),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", UNLICENSE),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-4.0", "under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work"),
    *((spdx, GNU.format(name=name, version=version)) for spdx, name, version, _ in GNU_LICENCES),
    *((spdx, f"under the GNU {name}, version {version}") for spdx, name, version, _ in GNU_LICENCES),
    *((spdx, f"GNU {name} Version {version}, {date}") for spdx, name, version, date in GNU_LICENCES),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in SPDX_IDS),
]
