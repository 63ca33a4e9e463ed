"""Wording of common licences as templates, in lower case and without punctuation.

`[...]` may be missing, `{n}` stands for up to n words before the word that follows, and `a|b` for
either word. All else must stand in its place. Full texts run from the grant to the end of the disclaimer.
"""

from __future__ import annotations

MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files [the software] to deal in the software without restriction including without limitation
the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to
permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all
copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be
liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from
out of or in connection with the software or the use or other dealings in the software
"""

ISC = """
permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby
granted provided that the above copyright notice and this permission notice appear in all copies
the software is provided as is and {12} disclaims|disclaim all warranties with regard to this software including
all implied warranties of merchantability and fitness in no event shall {12} be liable for any special direct
indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in
an action of contract negligence or other tortious action arising out of or in connection with the use or
performance of this software
"""

ZLIB = """
this software is provided as is without any express or implied warranty in no event will {12} be held liable for
any damages arising from the use of this software
permission is granted to anyone to use this software for any purpose including commercial applications and to
alter it and redistribute it freely subject to the following restrictions
[1] the origin of this software must not be misrepresented you must not claim that you wrote the original software
if you use this software in a product an acknowledgment|acknowledgement in the product documentation would be
appreciated but is not required
[2] altered source versions must be plainly marked as such and must not be misrepresented as being the original software
[3] this notice may not be removed or altered from any source distribution
"""

BSD_CONDITIONS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met
[1] redistributions of source code must retain the above copyright notice this list of conditions and the following
disclaimer
[2] redistributions in binary form must reproduce the above copyright notice this list of conditions and the
following disclaimer in the documentation and or other materials provided with the distribution
"""

BSD_ADVERTISING = """
[3] all advertising materials mentioning features or use of this software must display the following
acknowledgement|acknowledgment this product includes software developed by {16}
"""

BSD_NAMES = """
[3] [4] neither the name of {16} nor the names of its|their contributors may be used to endorse or promote products
derived from this software without specific prior written permission
"""

BSD_DISCLAIMER = """
this software is provided by {16} as is and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {16} be
liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business interruption however caused and
on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in
any way out of the use of this software even if advised of the possibility of such damage
"""

#: Label and template of every licence; notices name a licence, texts are the licence itself.
TEMPLATES = {
    "gpl-2.0": "gnu general public license {12} version 2",
    "gpl-3.0": "gnu general public license {12} version 3",
    "apache-2.0": "licensed under the apache license version 2 [0]",
    "mpl-2.0": "subject to the terms of the mozilla public license v|version 2 0",
    "cc-by-4.0": "licensed under [a] [the] [creative commons] [attribution] cc by 4 0",
    "cc-by-nc-4.0": "licensed under [a] [the] [creative commons] [attribution] cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under [a] [the] [creative commons] [attribution] cc by sa 4 0",
    "cc-by-nd-4.0": "licensed under [a] [the] [creative commons] [attribution] cc by nd 4 0",
    "mit-notice": "[released] [licensed] [distributed] under the [terms of the] mit license",
    "mit-text": MIT,
    "isc-text": ISC,
    "zlib-text": ZLIB,
    "bsd-2-clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "bsd-3-clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "bsd-4-clause": BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER,
}
